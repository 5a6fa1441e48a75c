"""Daily, fleet-wide and long-term statistics of speed and altitude."""
