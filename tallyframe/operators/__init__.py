"""DataFrame operators: rollups, joins, history windows, ordering, profiles, screens, sequences,
encoders, evaluation and models."""
