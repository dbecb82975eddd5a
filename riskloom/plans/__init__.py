"""End-to-end pipelines from input tables to scores: training, production scoring, evaluation and challenger models."""
