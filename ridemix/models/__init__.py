"""Statistical models of the passenger mix and of trip prices."""
