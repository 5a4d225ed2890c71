-- Every distributor x product of the planning universe on 2025-03-10 with its inputs (window-3 demand).
{planning_grid}
SELECT * FROM grid
