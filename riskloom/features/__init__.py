"""Feature tables used to train the scorers, with one module per source."""
