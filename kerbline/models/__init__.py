"""Statistical models of crash counts and crash severity."""
