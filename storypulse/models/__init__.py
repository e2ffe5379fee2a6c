"""Engagement prediction models: training, selection, saving and loading."""
