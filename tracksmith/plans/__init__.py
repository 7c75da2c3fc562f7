"""End-to-end plans: the track archive chain, report jobs and ready-made queries."""
