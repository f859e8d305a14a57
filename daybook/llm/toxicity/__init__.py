"""Toxicity scoring with a recurrent network implemented and trained in NumPy.

``features`` extracts word windows and character n-grams, ``network`` scores a window,
``training`` fits the network to document-level labels, and ``scoring`` runs both on Spark.
"""
