"""End-to-end forecasting pipelines that produce a leaderboard and a report from source tables."""
