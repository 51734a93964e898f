"""Readers and writers: Parquet tables, ``::`` text files, the rating log, the
recommendation store and report documents."""
