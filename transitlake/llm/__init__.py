"""Operators that prepare text for language-model training, each a Spark job
over tables of documents, pages, conversations or embeddings."""
