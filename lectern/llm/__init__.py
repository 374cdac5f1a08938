"""Operators that prepare text for training language models: quality rules and
classifiers, near-duplicate search, extraction, mixing, packing and formatting.
``jobs`` holds one ``(spark, data_dir)`` function per job."""
