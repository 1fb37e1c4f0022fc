"""The star schema: a brand dimension, a model dimension and a fact table of specifications."""
