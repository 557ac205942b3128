"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation over a table of documents (or web pages, conversations, vectors):
sharding, source mixing, duplicate and repeat removal, decontamination,
language identification, toxicity and quality scoring, personal data,
fingerprints, WARC archives, conversation repair and whitening of embeddings.  ``jobs`` applies each of them to a folder of tables.

Conventions shared by all operations: NULL text counts as empty, columns that
an operation adds replace input columns of the same name, and all other input
columns pass through where the operation returns documents.
"""
