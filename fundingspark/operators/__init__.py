"""DataFrame-to-DataFrame operators over the canonical funding history."""
