"""Sentiment labeling with a language-model service, and parsing of its call logs."""
