"""Sources: object listings, landed JSON flight files and the live poll feed."""
