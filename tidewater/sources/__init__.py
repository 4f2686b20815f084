"""Readers and writers: stored tables, raw archive lines and files, the
type dictionary, document files and relational databases."""
