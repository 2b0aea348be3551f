"""Prediction and clustering models trained on historical marketplace data.

A job with a cutoff date is a backtest: it trains on data known before the cutoff, predicts later
outcomes, and saves its model and evaluation metrics under ``models/`` in the target folder.
"""
