"""Prediction and segmentation models trained on the event log, each compared with a baseline."""
