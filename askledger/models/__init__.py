"""Question labelling models: language models with a common interface, and trained classifiers."""
