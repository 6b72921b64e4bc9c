"""Silver transforms and the warehouse jobs built from them."""
