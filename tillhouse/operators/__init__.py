"""Generic DataFrame operators. They contain no retail logic and assume any key may be skewed."""
