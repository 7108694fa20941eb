"""Text corpus preparation for language-model training: extraction, cleaning, deduplication, mixing and sharding.

Nothing else in the library depends on this package.
"""
