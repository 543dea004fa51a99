"""List, search, name, merge and trace catalog documents."""
