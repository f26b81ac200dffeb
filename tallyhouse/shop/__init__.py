"""Loading and reporting for the normalized shop tables: customers, products, orders and order items."""
