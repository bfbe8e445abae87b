"""Compute monthly recurring revenue (MRR) from renewal events, tenant settings and exchange rates."""
