"""Association rule mining that relates flight attributes to flight status."""
