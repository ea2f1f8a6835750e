"""Models for imputing missing source values and finding patterns in compensation."""
