"""Where topic records come from and where published records go."""
