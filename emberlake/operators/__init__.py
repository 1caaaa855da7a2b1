"""DataFrame-to-DataFrame operators: cleaning, models, lake layout, reports and checks."""
