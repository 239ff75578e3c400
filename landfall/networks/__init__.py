"""Graph analyses of linked entries, merged ports and migration between countries."""
