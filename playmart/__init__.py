"""playmart: a Spark-native warehouse for music-streaming activity logs.

It stages JSON activity logs and song metadata into typed tables, builds a star
schema (a song-play fact with user, song, artist and time dimensions), and runs
engagement, catalog-quality and listener reports over it. Every job is a plain
DataFrame plan, so Catalyst prunes, pushes down and plans the shuffles.
"""

__version__ = "0.1.0"
