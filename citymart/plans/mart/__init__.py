"""The city mart and its variants."""
