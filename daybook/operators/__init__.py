"""Generic DataFrame operators, independent of domain logic such as prices or sessions."""
