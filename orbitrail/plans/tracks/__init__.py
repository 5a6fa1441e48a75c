"""Trajectories: sessions, distances, resampling, simplification and revolutions."""
