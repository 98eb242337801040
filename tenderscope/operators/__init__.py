"""DataFrame-to-DataFrame operators: cleaning, classification, concentration, splitting, suppliers."""
