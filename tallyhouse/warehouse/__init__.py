"""Loading and reporting for the star schema: customer, product and date dimensions, and one fact row per sale."""
