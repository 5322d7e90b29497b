"""Preparing language-model training data from crawled documents and pages.

Each module holds one operator; :mod:`partfeed.llm.jobs` runs them over a
folder of tables. Nothing else in the library imports this package.
"""
