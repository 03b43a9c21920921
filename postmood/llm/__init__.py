"""Preparation of a text corpus for language-model training.

Each module holds one operator over tables of documents, pages or vectors;
``postmood.llm.queries`` applies them to a folder of tables.
"""
