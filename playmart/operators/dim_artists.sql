SELECT * FROM dart
