"""Readers for landed deliveries, stored dumps and dimension tables, and the
versioned writers that persist job results."""
