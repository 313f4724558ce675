"""The three job families, composed from sources, functions and operators."""
