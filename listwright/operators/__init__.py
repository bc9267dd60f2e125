"""DataFrame-to-DataFrame operators for contact lists."""
