"""Reports on instalment billing, payments and arrears."""
