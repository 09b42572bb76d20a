"""Statistics, estimates and social-network reports computed in a fixed number of passes."""
