"""Writer options for compressed text files. Spark's readers detect the codec by file extension."""

FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
