"""Assembled jobs: training and scoring tables, data checks, evaluation, scoring runs."""
