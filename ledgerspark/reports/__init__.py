"""Financial reports on net cost, outlays and cash."""
