"""Column expressions shared by the operators: JSON truthiness and fallback
chains, money and date text, and the HTML pass used on captured pages."""
