"""DataFrame-to-DataFrame operators: views, quality, months, model, measures, access, reports."""
