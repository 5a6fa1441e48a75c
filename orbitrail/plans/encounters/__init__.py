"""Reports on satellite visibility from ground sites and proximity between satellites."""
