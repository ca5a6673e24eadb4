"""Text corpus preprocessing for language model training. See README.md in this directory.

Nothing else in the library depends on this package.
"""
