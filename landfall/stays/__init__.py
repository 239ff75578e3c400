"""Length-of-stay, visitor presence and repeat-visit analyses."""
