"""LLM classification of call text and evaluation of the predicted labels."""
