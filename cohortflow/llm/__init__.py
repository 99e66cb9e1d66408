"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame and a
thin job `(spark, source_dir)` that applies it to a stored table. Work that
compares texts with one another is spread by `blocks`: documents are stored in
blocks of a few megabytes, and what a block needs to know about the rest of the
corpus comes back to it as bits.
"""
