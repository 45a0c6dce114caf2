"""Channel networks: the recommendation graph and the audience overlap graph."""
