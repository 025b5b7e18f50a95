"""Business rules for the drug catalogue, implemented as DataFrame transformations."""
