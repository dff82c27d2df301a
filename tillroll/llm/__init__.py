"""Preparation of training text: filters, scores, duplicate removal and tokenizing."""
