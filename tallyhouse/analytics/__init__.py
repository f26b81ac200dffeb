"""Customer, product and revenue analytics beyond the standard reports."""
