"""User behavior analytics: journeys, experiments, campaigns and loyalty."""
