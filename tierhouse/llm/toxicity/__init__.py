"""Toxicity classification using weak supervision.

Noisy lexicon- and pattern-based labeling functions vote on every text (``voters``). A generative model
estimates their accuracies and correlations from the votes (``label_model``), and a linear classifier
is trained on the resulting posterior labels (``classifier``).
"""
