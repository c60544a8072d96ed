"""DataFrame transformations. ``by`` lists the grouping columns, so a single call processes all groups."""
