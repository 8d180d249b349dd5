"""Monthly goals submitted by branch managers, and goal attainment by branch and advisor."""
