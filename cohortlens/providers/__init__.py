"""Adapters for external models (sentence encoders and text generators) that run on the executors."""
