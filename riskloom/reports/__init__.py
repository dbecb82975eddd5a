"""Reports for analysis before and after training: baselines, profiles, drift and coverage."""
