"""Encoders and scorers: lexical baselines, pretrained model adapters, and models trained on the catalog."""
