"""DataFrame transformations: general-purpose operators, plus extraction and cleaning steps."""
